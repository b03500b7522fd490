SELECT * EXCLUDE (datname) FROM $carried_values
