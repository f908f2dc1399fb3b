"""Table definitions for a training corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import FolderSource, SchemaMismatch, Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int")
PAGES = Table("pages", "page_id bigint, url string")
URL_RULES = Table("url_rules", "verdict string, host string, path string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")
LABELLED_EMBEDDINGS = Table("embeddings", f"{EMBEDDINGS.ddl}, label string")


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the declared columns of ``table``. Raises ``SchemaMismatch`` if any file is missing one.

    Corpora come from many tools, so narrower stored types are upcast to the declared schema.
    """
    raw_df = FolderSource(spark, data_dir).read_stored(table)
    if missing := sorted(set(table.schema.names) - set(map(str.lower, raw_df.columns))):
        raise SchemaMismatch(f"{table.name} lacks {', '.join(missing)}")
    return raw_df.select(
        [F.col(field.name).cast(field.dataType) for field in table.schema]
    )
