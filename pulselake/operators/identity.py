"""Linking generated user ids that belong to one person.

Posts with a blank id get a new generated id each time, so one person can
own many ids. Ids that share a normalised username are linked, and each
connected component is one person, named by its least id. Every id is linked
to the least id of each of its names, so a name shared by very many ids adds
one edge per id.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pulselake.operators.components import connected_components
from pulselake.session import checkpoint_root


@pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """Trim white space and apply Unicode case folding."""
    return names.map(lambda s: None if s is None else s.strip().casefold())


def merge_generated_user_ids(accepted: DataFrame) -> DataFrame:
    """Per distinct user id: its component's least id and the component size.

    Aggregates are written before they are joined back, which lets adaptive
    execution split a name or a component that holds very many ids.
    """
    checkpoint_root(accepted.sparkSession)
    named = (accepted.select("user_id", normalise_name("username").alias("name"))
             .distinct().checkpoint())
    linked = named.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    least = linked.groupBy("name").agg(F.min("user_id").alias("least")).checkpoint()
    people = connected_components(linked.join(least, "name"), "user_id", "least")
    canon = (named.select("user_id").distinct()
             .join(people.withColumnRenamed("node", "user_id"), "user_id", "left")
             .select("user_id", F.coalesce("component", "user_id").alias("canonical_id"))
             .checkpoint())
    sizes = canon.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return canon.join(sizes, "canonical_id").select("user_id", "canonical_id", "component_size")
