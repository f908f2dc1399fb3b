from contextlib import ExitStack

import pytest

from tallyhouse.llm import suffix_array
from tallyhouse.llm.settings import (
    BATCH_BYTES_CONF,
    SHUFFLE_CLEANUP_CONF,
    SESSION_SETTINGS,
    limit_arrow_batch_size,
    releasing_shuffles,
)
from tallyhouse.session import clone_session
from tests.llm.corpus import TEXTS_DDL
from tests.support import to_multiset, make_dataframe


@pytest.mark.parametrize(
    "chosen",
    [SESSION_SETTINGS, {BATCH_BYTES_CONF: "32m", SHUFFLE_CLEANUP_CONF: "false"}],
)
def test_explicit_session_config_is_not_overridden(spark, monkeypatch, chosen):
    session = clone_session(spark, chosen)
    docs = make_dataframe(
        session, TEXTS_DDL, [(1, "a repeated text"), (2, "a repeated text!")]
    )
    for method_name in ("set", "unset"):
        monkeypatch.delattr(type(session.conf), method_name)
    assert to_multiset(
        suffix_array.remove_repeats(docs, 8), "doc_id", "kept"
    ) == to_multiset([(1, b"a repeated text"), (2, b"!")])


def test_default_arrow_batch_limit_is_applied_when_unset(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF) == SESSION_SETTINGS[BATCH_BYTES_CONF]


def test_shuffle_cleanup_is_unset_only_after_last_overlapping_context_exits(spark):
    session = spark.newSession()
    first = ExitStack()
    second = ExitStack()
    first.enter_context(releasing_shuffles(session))
    second.enter_context(releasing_shuffles(session))
    first.close()
    assert session.conf.get(SHUFFLE_CLEANUP_CONF, None) == "true"
    second.close()
    assert session.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
