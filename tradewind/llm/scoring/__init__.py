"""Language-model scoring of documents."""
