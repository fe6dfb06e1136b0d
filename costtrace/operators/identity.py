"""Teacher identities: teacher IDs and payroll employees tied together by name
matches or supplied IDs, followed across years as connected components.

Components are found by label propagation on the bipartite graph: every
teacher starts with its own ID as label, employees take the smallest label
of their teachers, teachers the smallest label of their employees, and each
teacher then jumps to its label's label (pointer jumping), which halves long
chains every round.  Rounds repeat until no label changes, however long the
chains; each round's labels are checkpointed to the shared folder so the
plan stays one round deep and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costtrace.session import work_dir


def identity_edges(matches: DataFrame, payroll: DataFrame) -> DataFrame:
    """Distinct teacher -> (district, employee) edges from name matches and
    from payroll lines carrying a state teacher ID."""
    by_name = matches.select("teacher_id", "district_id", "employee_id")
    by_id = (payroll.where(F.col("state_id").isNotNull())
             .select(F.col("state_id").alias("teacher_id"), "district_id", "employee_id"))
    return by_name.unionByName(by_id).distinct()


def connected_teachers(edges: DataFrame) -> DataFrame:
    """Component label (smallest teacher ID) of every teacher in ``edges``."""
    spark = edges.sparkSession
    work_dir(spark)
    labels = edges.select("teacher_id").distinct().withColumn("label", F.col("teacher_id"))
    labels = labels.checkpoint()
    while True:
        emp = (edges.join(labels, "teacher_id")
               .groupBy("district_id", "employee_id").agg(F.min("label").alias("elabel")))
        cand = (edges.join(emp, ["district_id", "employee_id"])
                .groupBy("teacher_id").agg(F.min("elabel").alias("cand")))
        step = (labels.join(cand, "teacher_id", "left")
                .select("teacher_id", F.least("label", F.coalesce("cand", "label")).alias("label")))
        parent = step.select(F.col("teacher_id").alias("__p"), F.col("label").alias("__pl"))
        jumped = (step.join(parent, step["label"] == parent["__p"], "left")
                  .select("teacher_id", F.least("label", F.coalesce("__pl", "label"))
                          .alias("label"))).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "__old"), "teacher_id")
                   .where(F.col("label") != F.col("__old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def identity_clusters(edges: DataFrame) -> DataFrame:
    """One row per node: kind, district_id (null for teachers), id, cluster
    (smallest teacher ID of the component) and size (nodes in it)."""
    labels = connected_teachers(edges)
    emp = (edges.join(labels, "teacher_id").groupBy("district_id", "employee_id")
           .agg(F.min("label").alias("cluster")))
    nodes = (labels.select(F.lit("teacher").alias("kind"),
                           F.lit(None).cast("bigint").alias("district_id"),
                           F.col("teacher_id").cast("string").alias("id"),
                           F.col("label").alias("cluster"))
             .unionByName(emp.select(F.lit("employee").alias("kind"), "district_id",
                                     F.col("employee_id").alias("id"), "cluster")))
    sizes = nodes.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, "cluster").select("kind", "district_id", "id", "cluster", "size")
