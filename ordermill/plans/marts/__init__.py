"""Reporting marts built on stored orders. All order statuses are included unless a report states otherwise."""
