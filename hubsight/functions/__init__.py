"""Column-level helpers: null rules for sums and means, calendar fields, text
normalisation and planar / projected geometry, all as Spark expressions."""
