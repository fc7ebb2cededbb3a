"""Appending RATED edges and User nodes to a film graph kept as Parquet tables.

Each load writes its new edges and its new users (see ``loads``); a rerun replaces them, so
it adds nothing, and nothing is ever deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from clickwise.operators import loads
from clickwise.schemas import RATED_EDGES

USERS = StructType([StructField("user_id", LongType())])


class GraphStore:
    def __init__(self, spark: SparkSession, root: str, base_rated: DataFrame):
        self.spark = spark
        self.edges_path = os.path.join(root, "rated_added")
        self.users_path = os.path.join(root, "users_added")
        self.base_rated = base_rated.select("user_id", "movie_id", "stars")

    def added_edges(self) -> DataFrame:
        return loads.read_loads(self.spark, self.edges_path, RATED_EDGES).select("user_id", "movie_id", "stars")

    def added_users(self) -> DataFrame:
        return loads.read_loads(self.spark, self.users_path, USERS)

    def rated(self) -> DataFrame:
        """Existing edges plus every loaded edge."""
        return self.base_rated.unionByName(self.added_edges())

    def users(self) -> DataFrame:
        return self.base_rated.select("user_id").unionByName(self.added_users()).distinct()

    def load_edges(self, edges: DataFrame, load_id: str) -> DataFrame:
        """Write a load's edges and its users not yet in the graph; return the edges."""
        edges = edges.select("user_id", "movie_id", "stars")
        loads.write_load(self.edges_path, edges, load_id)
        written = loads.read_loads(self.spark, self.edges_path, RATED_EDGES, load_id)
        # Users new to the base graph; users() reads all loads as a set, so a user added
        # by two loads is still one node.
        new_users = written.select("user_id").distinct().join(self.base_rated.select("user_id"), "user_id", "left_anti")
        loads.write_load(self.users_path, new_users, load_id)
        return written
