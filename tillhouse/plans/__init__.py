"""The daily run: CSV drops to bronze, bronze to silver, silver to gold."""
