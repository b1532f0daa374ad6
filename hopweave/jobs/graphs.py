"""Graph jobs with text input and output: minimum spanning forest and topological layering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.graph.forests import compute_minimum_spanning_forest
from hopweave.graph.layering import compute_topological_layers
from hopweave.jobs.base import StagedInputReader, Job
from hopweave.sources import formats
from hopweave.sources.writers import to_key_value_lines


@dataclass
class SpanningForestJob(Job):
    """Read ``i,j,cost`` edges and write their minimum spanning forest as ``lo<TAB>hi<TAB>cost``."""

    NAME = "forest"
    INPUTS = ("graph",)

    graph: str
    intermediate: str
    output: str

    def rows(self, reader: StagedInputReader) -> DataFrame:
        [costs] = reader.totals(
            ["i", "j"], F.min("v").alias("cost"), graph=formats.MATRIX_ENTRY
        )
        edges = costs.selectExpr("i AS src", "j AS dst", "cost")
        forest = reader.stages.table(
            "forest", lambda: compute_minimum_spanning_forest(edges)
        )
        return to_key_value_lines(forest.df, ["lo", "hi"])


@dataclass
class LayersJob(Job):
    """Read ``src,dst`` lines and write ``layer<TAB>component<TAB>id`` in topological order."""

    NAME = "layers"
    INPUTS = ("edges",)

    edges: str
    intermediate: str
    output: str

    def rows(self, reader: StagedInputReader) -> DataFrame:
        [edges] = reader.totals(["src", "dst"], edges=formats.EDGE)
        layers = reader.stages.table(
            "layers", lambda: compute_topological_layers(edges.drop("n_lines"))
        )
        return to_key_value_lines(layers.df, ["layer", "component", "id"])
