"""Mine relationships between artists, songs and listeners from the event log and the catalogue."""
