"""Compare each SQL-expressible query with its reference SQL on sample, edge-case and empty data."""

import pyarrow as pa
import pytest

from hopweave.queries import (
    degrees,
    files,
    graphs,
    matrices,
    merges,
    partitions,
    paths,
    programs,
    records,
    streams,
)
from tests.datasets import as_rows
from tests.helpers import assert_rows

REFERENCE_SQL = {
    programs.mean_per_key_job: programs.TEXT_MEANS_SQL,
    programs.employee_join_job: programs.TEXT_JOIN_SQL,
    programs.degree_distribution_job: programs.TEXT_DEGREE_DISTRIBUTION_SQL,
    programs.matrix_multiply_job: programs.TEXT_PRODUCT_SQL,
    programs.graph_partition_job: programs.TEXT_CLUSTER_SIZES_SQL,
    programs.graph_partition_restart: programs.CLUSTER_GROWTH_SQL,
    programs.run_all_programs: programs.PROGRAM_REPORT_SQL,
    programs.validate_input_files: programs.FILE_PARSE_STATUS_SQL,
    programs.tagged_union: programs.TAGGED_STAFF_SQL,
    programs.adjacency_to_edges: programs.EDGE_LIST_SQL,
    programs.compare_result_folders: programs.MEAN_COMPARISON_SQL,
    files.read_records: files.STAFF_RECORDS_SQL,
    files.read_edges: files.EDGE_RECORDS_SQL,
    files.read_matrix: files.MATRIX_RECORDS_SQL,
    files.read_adjacency: files.ADJACENCY_RECORDS_SQL,
    files.write_text: files.JOIN_LINES_SQL,
    files.save_stage: files.STORED_CELLS_SQL,
    records.group_mean: records.KEY_MEANS_SQL,
    records.key_statistics: records.KEY_STATISTICS_SQL,
    records.measurement_outliers: records.OUTLIERS_SQL,
    records.equi_join: records.STAFF_JOIN_SQL,
    records.department_headcount: records.HEADCOUNT_SQL,
    degrees.out_degrees: degrees.OUT_DEGREES_SQL,
    degrees.degree_distribution: degrees.DEGREE_DISTRIBUTION_SQL,
    degrees.degree_histogram: degrees.ADJACENCY_HISTOGRAM_SQL,
    degrees.vertex_degrees: degrees.VERTEX_DEGREES_SQL,
    degrees.degree_tails: degrees.DEGREE_TAILS_SQL,
    degrees.top_degree_vertices: degrees.TOP_DEGREES_SQL,
    degrees.neighbour_degree_profile: degrees.NEIGHBOUR_DEGREES_SQL,
    degrees.degree_power_law_fit: degrees.POWER_LAW_FIT_SQL,
    degrees.approx_heavy_sources: degrees.HEAVY_SOURCES_SQL,
    graphs.graph_summary: graphs.GRAPH_SUMMARY_SQL,
    graphs.adjacency_audit: graphs.ADJACENCY_AUDIT_SQL,
    graphs.edges_to_adjacency: graphs.ADJACENCY_LINES_SQL,
    graphs.graph_to_matrix: graphs.TRANSITION_MATRIX_SQL,
    graphs.undirected_simple_graph: graphs.UNDIRECTED_LINKS_SQL,
    graphs.triangle_counts: graphs.TRIANGLE_COUNTS_SQL,
    graphs.edge_neighbour_overlap: graphs.NEIGHBOUR_OVERLAP_SQL,
    graphs.pagerank: graphs.PAGERANK_SQL,
    graphs.label_propagation: graphs.LABEL_PROPAGATION_SQL,
    partitions.first_seeds: partitions.SEEDS_SQL,
    partitions.seed_labels: partitions.SEED_LABELS_SQL,
    partitions.multi_source_bfs: partitions.LABELS_SQL,
    partitions.assigned_vertices: partitions.ASSIGNED_LABELS_SQL,
    partitions.propagate_labels: partitions.CANDIDATE_LABELS_SQL,
    partitions.nearest_label: partitions.NEXT_LABELS_SQL,
    partitions.partition_graph: partitions.CLUSTER_SIZES_SQL,
    partitions.cluster_sizes: partitions.HUB_CLUSTER_SIZES_SQL,
    partitions.partition_quality: partitions.PARTITION_QUALITY_SQL,
    partitions.partition_cluster_graph: partitions.CLUSTER_GRAPH_SQL,
    partitions.cluster_degree_distribution: partitions.CLUSTER_DEGREES_SQL,
    partitions.partition_shards: partitions.SHARDS_SQL,
    partitions.partition_overlap: partitions.CLUSTER_OVERLAP_SQL,
    paths.bfs_paths: paths.SHORTEST_PATHS_SQL,
    paths.seed_distances: paths.SEED_DISTANCES_SQL,
    paths.partition_size_bounds: paths.SIZE_BOUNDS_SQL,
    paths.seeded_pagerank: paths.SEEDED_PAGERANK_SQL,
    matrices.group_sum: matrices.CELLS_SQL,
    matrices.sort_by_key: matrices.SORTED_ENTRIES_SQL,
    matrices.matrix_sorted_export: matrices.SORTED_LAYOUTS_SQL,
    matrices.matrix_profile: matrices.MATRIX_PROFILE_SQL,
    matrices.matrix_elementwise: matrices.ELEMENTWISE_SQL,
    matrices.product_fan_out: matrices.FAN_OUT_SQL,
    matrices.partial_products: matrices.PRODUCT_TERMS_SQL,
    matrices.matmul: matrices.PRODUCT_SQL,
    matrices.matrix_vector_product: matrices.PRODUCT_ROW_SUMS_SQL,
    matrices.product_top_cells: matrices.TOP_CELLS_SQL,
    matrices.masked_product: matrices.MASKED_PRODUCT_SQL,
    matrices.min_plus_product: matrices.MIN_PLUS_SQL,
    matrices.matrix_power: matrices.CUBE_SQL,
    matrices.gram_matrix: matrices.GRAM_MATRIX_SQL,
    matrices.similar_columns: matrices.SIMILAR_COLUMNS_SQL,
    merges.merge_key_means: merges.MERGED_MEANS_SQL,
    merges.merge_edge_counts: merges.MERGED_EDGE_COUNTS_SQL,
    merges.merge_degree_distribution: merges.DEGREE_SHIFT_SQL,
    merges.merge_matrix_product: merges.MERGED_PRODUCT_SQL,
    merges.merge_partition_labels: merges.LABEL_MOVES_SQL,
    merges.upsert_departments: merges.REFRESHED_STAFF_SQL,
    streams.stream_mean_per_key: streams.STREAMED_MEANS_SQL,
    streams.stream_hourly_means: streams.HOURLY_MEANS_SQL,
    streams.stream_employee_join: streams.STREAMED_STAFF_SQL,
    streams.stream_matrix_product: streams.STREAMED_PRODUCT_SQL,
    streams.stream_degree_distribution: streams.STREAMED_DEGREES_SQL,
    streams.stream_graph_growth: streams.GRAPH_GROWTH_SQL,
    streams.stream_top_sources: streams.TOP_SOURCES_SQL,
    streams.stream_mutual_edges: streams.RECIPROCATED_EDGES_SQL,
    streams.stream_cluster_traffic: streams.CLUSTER_TRAFFIC_SQL,
}


def column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(dataset, query):
    actual = dataset.result(query)
    expected = dataset.sql(REFERENCE_SQL[query])
    assert column_types(actual) == column_types(expected)
    assert_rows(as_rows(actual), as_rows(expected))
