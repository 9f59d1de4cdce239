"""PySpark batch, streaming and machine learning jobs for indoor-farm data."""

__version__ = "0.1.0"
