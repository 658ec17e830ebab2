"""Stages that write to the warehouse, and the pipeline that orchestrates them."""
