SELECT * FROM instants
