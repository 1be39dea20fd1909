"""Declared schemas, readers for review / interaction / rating inputs, and sinks."""

from critiq.sources.schemas import (BUSINESS_SCHEMA, INTERACTION_SCHEMA,
                                    RATING_SCHEMA, REVIEW_SCHEMA)
from critiq.sources.readers import (clean_interactions, clean_ratings,
                                    drop_header_rows, read_businesses,
                                    read_interactions, read_ratings,
                                    read_reviews, read_table, table_path,
                                    test_pairs)

__all__ = [
    "BUSINESS_SCHEMA", "INTERACTION_SCHEMA", "RATING_SCHEMA", "REVIEW_SCHEMA",
    "clean_interactions", "clean_ratings", "drop_header_rows", "read_businesses",
    "read_interactions", "read_ratings", "read_reviews", "read_table",
    "table_path", "test_pairs",
]
