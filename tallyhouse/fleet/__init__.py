"""Car fleet ingestion and mileage reports by make and model."""
