"""Machine learning models trained on listening behaviour and the catalogue."""
