"""Column-level building blocks: schemas, JSON codecs and time conversions."""
