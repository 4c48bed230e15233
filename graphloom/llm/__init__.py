"""Operations of a training-data pipeline: deduplication, scoring, filtering, mixing and sharding of documents."""
