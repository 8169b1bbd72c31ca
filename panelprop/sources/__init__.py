"""Reading raw extracts and writing layered tables."""
