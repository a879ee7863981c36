"""Settlement, bank files and fraud analytics for a stored-value card scheme, on PySpark."""

__version__ = "0.1.0"
