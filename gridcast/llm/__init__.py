"""Operations for preparing large text corpora: scoring, deduplication, mixing, sharding, encoding."""
