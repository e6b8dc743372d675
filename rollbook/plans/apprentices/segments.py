"""Clustering of programs into segments with similar intake and outcomes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollbook.operators.tally import RECORD_COUNT_COLUMN, count_records, preaggregate
from rollbook.plans.apprentices.layout import CANCELLED, COMPLETED
from rollbook.workspace import materialize


def program_segments(
    records: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster programs with k-means on their shares of new, completed and cancelled records.

    The model is fitted on distinct feature vectors, weighted by program count. This has the same optimum and
    makes each iteration far cheaper.
    """
    status = col("apprentice_status_code")
    conditions = {
        "new_share": col("new_apprentice") == 1,
        "completed_share": status == COMPLETED,
        "cancelled_share": status == CANCELLED,
    }
    shares = (
        (count_records(records, condition) / count_records(records)).alias(name)
        for name, condition in conditions.items()
    )
    programs = materialize(
        records.dropna(subset="program_number").groupBy("program_number").agg(*shares)
    )
    if programs.isEmpty():
        return programs.withColumn("segment", lit(0))

    assembler = VectorAssembler(inputCols=list(conditions), outputCol="features")
    # The block solver fails when there are fewer distinct feature vectors than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol=RECORD_COUNT_COLUMN,
        predictionCol="segment",
        solver="row",
        maxIter=100,
        tol=1e-5,
    )
    model = kmeans.fit(
        assembler.transform(materialize(preaggregate(programs, list(conditions))))
    )
    return model.transform(assembler.transform(programs)).drop("features")
