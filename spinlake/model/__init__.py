"""The star schema: four dimensions and the songplays fact table."""
