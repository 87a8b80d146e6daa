"""Column builders: metrics, feed dates, text normalisation and cleaning."""
