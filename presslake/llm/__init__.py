"""Training-data preparation on Spark: sharding, filtering, de-duplication, tokenising, packing and archiving."""
