"""Column-level functions: parsing, labelling, keys and JSON codecs."""
