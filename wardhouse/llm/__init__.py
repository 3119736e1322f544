"""Text corpus preparation for language-model training: filtering, duplicate detection, mixing and sharding."""
