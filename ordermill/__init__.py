"""Ordermill: Spark pipelines that turn raw e-commerce orders into a star schema and reports."""

__version__ = "0.1.0"
