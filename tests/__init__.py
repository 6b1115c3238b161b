"""Library test suite. Datasets are read from the directory set in TEST_DATA_DIR."""
