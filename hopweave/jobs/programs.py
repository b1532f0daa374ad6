"""The five programs: mean per key, employee join, degree distribution, product and partition."""

from __future__ import annotations

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hopweave.graph.degrees import degree_histogram
from hopweave.graph.edges import adjacency_to_edges
from hopweave.graph.partition import (
    MAX_DEPTH,
    SEED_COUNT,
    cluster_sizes,
    first_seeds,
    iter_checkpointed_rounds,
)
from hopweave.jobs.base import StagedInputReader, Job, JobReport
from hopweave.matrix.products import multiply_cells
from hopweave.operators.relational import union_all
from hopweave.operators.skew import JoinIndex
from hopweave.operators.staff import join_employee_departments
from hopweave.plans.snapshots import Snapshot
from hopweave.plans.stages import Stages, read_stage
from hopweave.sources import formats
from hopweave.sources.publishing import check_overwrite
from hopweave.sources.writers import to_key_value_lines


@dataclass
class MeanJob(Job):
    """Read ``key,value`` lines and write ``key<TAB>mean`` in key order."""

    NAME = "mean"
    INPUTS = ("measurements",)

    measurements: str
    output: str
    intermediate: str | None = None

    def rows(self, reader: StagedInputReader) -> DataFrame:
        sum_of_values = F.sum("val").alias("total")
        [sums] = reader.totals(
            ["key_id"], sum_of_values, measurements=formats.MEASUREMENT
        )
        return to_key_value_lines(
            sums.selectExpr("key_id", "total / n_lines AS mean"), ["key_id"]
        )


@dataclass
class JoinJob(Job):
    """Read employees and departments and write ``dno<TAB>ename<SPACE>dname`` in ``dno`` order."""

    NAME = "join"
    INPUTS = ("employees", "departments")

    employees: str
    departments: str
    output: str
    intermediate: str | None = None

    def rows(self, reader: StagedInputReader) -> DataFrame:
        def join_inputs() -> DataFrame:
            return join_employee_departments(
                employees, departments, reader.count("used", "departments")
            )

        employees, departments = reader.records(
            ["address"], employees=formats.EMPLOYEE, departments=formats.DEPARTMENT
        )
        joined = (
            reader.stages.table("pairs", join_inputs).df
            if self.intermediate
            else join_inputs()
        )
        return to_key_value_lines(joined, ["dno"], value_sep=" ")

    def pairs(self, spark: SparkSession) -> DataFrame:
        """Read the typed join result of a run with ``intermediate`` set.

        In the text output, the boundary between employee and department names is ambiguous.
        """
        return read_stage(spark, f"{self.intermediate}/pairs")


@dataclass
class DegreesJob(Job):
    """Read ``src,dst`` lines and write ``degree<TAB>count`` in degree order."""

    NAME = "degrees"
    INPUTS = ("edges",)

    edges: str
    output: str
    intermediate: str | None = None
    """Directory for the ``degrees`` table; defaults to ``<output>.stages``."""

    def __post_init__(self) -> None:
        self.intermediate = self.intermediate or f"{self.output.rstrip('/')}.stages"

    def rows(self, reader: StagedInputReader) -> DataFrame:
        [counts] = reader.totals(["src"], edges=formats.EDGE)
        degrees = reader.stages.table("degrees", lambda: counts.toDF("src", "degree"))
        return to_key_value_lines(degree_histogram(degrees.df), ["degree"])


@dataclass
class MultiplyJob(Job):
    """Read two matrices of ``i,j,v`` lines and write their product as ``i<TAB>j<TAB>v``."""

    NAME = "multiply"
    INPUTS = ("m", "n")

    m: str
    n: str
    intermediate: str
    output: str

    def rows(self, reader: StagedInputReader) -> DataFrame:
        cell_value = F.sum("v").alias("v")
        m, n = reader.totals(
            ["i", "j"], cell_value, m=formats.MATRIX_ENTRY, n=formats.MATRIX_ENTRY
        )
        return to_key_value_lines(multiply_cells(m, n), ["i", "j"])


@dataclass
class PartitionJob(Job):
    """Read adjacency lines, grow clusters from the first vertices and write their sizes.

    Labels are checkpointed to ``<intermediate>/round-<n>`` after seeding and after each round.
    """

    NAME = "partition"
    INPUTS = ("graph",)
    PARAMETERS = ("seeds", "max_depth")
    REFUSES_STALE_STAGES = True

    graph: str
    intermediate: str
    output: str
    _: KW_ONLY
    seeds: int = SEED_COUNT
    max_depth: int = MAX_DEPTH

    def __post_init__(self) -> None:
        if self.seeds < 1 or self.max_depth < 0:
            raise ValueError("need at least one seed and a depth of at least 0")

    def rows(self, reader: StagedInputReader) -> DataFrame:
        labels = self._rounds(reader, self.max_depth)[-1]
        return to_key_value_lines(cluster_sizes(labels.df), ["centroid"])

    def run_until(self, spark: SparkSession, round_no: int) -> None:
        """Checkpoint the rounds up to ``round_no`` and stop without publishing output."""
        self.check(spark)
        self._rounds(self._intake(spark), min(round_no, self.max_depth))

    @classmethod
    def resume(
        cls, spark: SparkSession, intermediate: str, output: str, replace: bool = False
    ) -> JobReport:
        """Resume a stopped run from its checkpoints; the original text input is not required."""
        check_overwrite(spark, output, replace)
        stages = Stages.reopen(spark, intermediate, "graph")
        job = cls(
            "", intermediate, output, replace=replace, **stages.origin["parameters"]
        )
        return job._publish(StagedInputReader(stages, paths={}, strict=False))

    def sizes_by_round(self, spark: SparkSession) -> DataFrame:
        """Return ``(round_no, centroid, size)`` from the checkpoints of a completed run."""
        rounds = [
            read_stage(spark, f"{self.intermediate}/round-{n}").withColumn(
                "round_no", lit(n)
            )
            for n in range(self.max_depth + 1)
        ]
        return (
            union_all(*rounds)
            .groupBy("round_no", "centroid")
            .agg(count("*").alias("size"))
        )

    def _rounds(self, reader: StagedInputReader, last_round: int) -> list[Snapshot]:
        [adjacency] = reader.records(graph=formats.ADJACENCY)
        seeds = first_seeds(adjacency, self.seeds)
        with JoinIndex(adjacency_to_edges(adjacency), "src") as edges:
            return list(
                iter_checkpointed_rounds(edges, seeds, reader.stages, last_round)
            )
