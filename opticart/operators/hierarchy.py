"""The supervision hierarchy of employees: chain walks and team rollups as iterative DataFrame jobs.

Chains are resolved by pointer doubling: every round, each unresolved employee jumps to the node its
current target points at, so the distance covered doubles and a chain of any length resolves in
O(log length) rounds.  A chain that covers more steps than there are employees must revisit one, which is
how cycles are found.  Each round's state is checkpointed to the shared checkpoint folder, so lineage
stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opticart.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def supervisor_hierarchy(employee: DataFrame) -> DataFrame:
    """Per employee: status ('ok', 'dangling' or 'cycle'), depth and top supervisor of the chain above it.

    'ok' chains end at an employee without supervisor (depth = steps to it); 'dangling' chains reach an id
    that is no employee (depth = steps to the last employee on the chain); 'cycle' chains revisit an
    employee (depth and top null).
    """
    emps = employee.select(F.col("emp_person_id").alias("id"), F.col("supervisor_emp_person_id").alias("sup")).dropDuplicates(["id"])
    known = emps.select(F.col("id").alias("sup"), F.lit(True).alias("_is_emp"))
    start = emps.join(known, "sup", "left")
    # state: id, nxt (node reached after d steps), d, status (null while unresolved), depth, top
    state = start.select(
        "id",
        F.col("sup").alias("nxt"),
        F.lit(1).cast("long").alias("d"),
        F.when(F.col("sup").isNull(), "ok")
        .when(F.col("_is_emp").isNull(), "dangling")
        .when(F.col("sup") == F.col("id"), "cycle")
        .alias("status"),
        F.when(F.col("sup").isNull() | F.col("_is_emp").isNull(), F.lit(0).cast("long")).alias("depth"),
        F.when(F.col("sup").isNull() | F.col("_is_emp").isNull(), F.col("id")).alias("top"),
    )
    state = _checkpoint(state)
    limit = state.count()
    while state.where(F.col("status").isNull()).limit(1).count() > 0:
        target = state.select(
            F.col("id").alias("nxt"), F.col("nxt").alias("t_nxt"), F.col("d").alias("t_d"),
            F.col("status").alias("t_status"), F.col("depth").alias("t_depth"), F.col("top").alias("t_top"),
        )
        step = state.join(target, "nxt", "left")
        open_ = F.col("status").isNull()
        resolved = open_ & F.col("t_status").isNotNull()
        jumped_d = F.col("d") + F.col("t_d")
        state = step.select(
            "id",
            F.when(open_ & ~resolved, F.col("t_nxt")).otherwise(F.col("nxt")).alias("nxt"),
            F.when(open_ & ~resolved, jumped_d).otherwise(F.col("d")).alias("d"),
            F.when(resolved, F.col("t_status"))
            .when(open_ & (jumped_d > limit), F.lit("cycle"))
            .otherwise(F.col("status")).alias("status"),
            F.when(resolved & (F.col("t_status") != "cycle"), F.col("d") + F.col("t_depth")).otherwise(F.col("depth")).alias("depth"),
            F.when(resolved & (F.col("t_status") != "cycle"), F.col("t_top")).otherwise(F.col("top")).alias("top"),
        )
        state = _checkpoint(state)
    return state.select(
        F.col("id").alias("emp_person_id"),
        "status",
        F.when(F.col("status") != "cycle", F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("status") != "cycle", F.col("top")).alias("top_emp_person_id"),
    )


def team_sales_rollup(employee: DataFrame, sales: DataFrame, product: DataFrame) -> DataFrame:
    """Units and value sold by each employee and everyone below them.

    Own sales are aggregated per seller first; team totals are then added bottom-up one depth level per
    round, so each round moves only one level's partial sums to their supervisors.  Employees on a cycle
    keep only their own sales and pass nothing up.
    """
    chain = supervisor_hierarchy(employee)
    sup = employee.select(F.col("emp_person_id"), F.col("supervisor_emp_person_id").alias("parent")).dropDuplicates(["emp_person_id"])
    priced = sales.groupBy("emp_person_id", "product_id").agg(F.sum("quantity").alias("units")).join(
        product.select("product_id", "price"), "product_id", "left"
    )
    own = priced.groupBy("emp_person_id").agg(
        F.sum("units").alias("own_units"), F.sum(F.col("units") * F.col("price")).alias("own_value")
    )
    state = (
        chain.join(sup, "emp_person_id")
        .join(own, "emp_person_id", "left")
        .select(
            "emp_person_id",
            F.when(F.col("status") != "cycle", F.col("parent")).alias("parent"),
            F.col("depth"),
            F.coalesce("own_units", F.lit(0)).cast("long").alias("own_units"),
            F.coalesce("own_value", F.lit(0)).cast("decimal(38,2)").alias("own_value"),
        )
        .withColumns({"team_size": F.lit(1).cast("long"), "team_units": F.col("own_units"), "team_value": F.col("own_value")})
    )
    state = _checkpoint(state)
    max_depth = state.agg(F.max("depth")).first()[0] or 0
    for level in range(max_depth, 0, -1):
        up = state.where(F.col("depth") == level).groupBy(F.col("parent").alias("emp_person_id")).agg(
            F.sum("team_size").alias("c_size"), F.sum("team_units").alias("c_units"), F.sum("team_value").alias("c_value")
        )
        state = state.join(up, "emp_person_id", "left").select(
            "emp_person_id", "parent", "depth", "own_units", "own_value",
            (F.col("team_size") + F.coalesce("c_size", F.lit(0))).alias("team_size"),
            (F.col("team_units") + F.coalesce("c_units", F.lit(0))).cast("long").alias("team_units"),
            (F.col("team_value") + F.coalesce("c_value", F.lit(0))).cast("decimal(38,2)").alias("team_value"),
        )
        if level % 4 == 0:
            state = _checkpoint(state)
    return state.select(
        "emp_person_id", F.col("team_size").cast("long"), "own_units", "own_value", "team_units", "team_value"
    )
