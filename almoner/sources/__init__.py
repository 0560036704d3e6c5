"""Source table schemas, readers, validation and storage."""
