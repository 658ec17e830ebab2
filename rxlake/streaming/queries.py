"""Queries that stream a data folder in three increments, restarting the streams between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.functions.money import sum_dollars
from rxlake.layers import DataFolder
from rxlake.plans.seeding import create_silver_warehouse
from rxlake.streaming import audited
