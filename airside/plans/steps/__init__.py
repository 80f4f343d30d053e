"""Individual pipeline steps that can be run standalone to inspect their output."""

from airside.plans.steps.combination import (
    align_series,
    inner_join,
    left_join,
    lookup_override,
    outer_join,
    patch_rows,
    union_all,
    union_widen,
)
from airside.plans.steps.conversions import (
    cast_numeric,
    derive_arithmetic,
    null_non_numeric,
    parse_date,
    parse_date_any,
    period_key,
    recode_values,
    round_half_even,
    row_mean,
    split_merged_cells,
    split_once,
    strip_literal,
)
from airside.plans.steps.defects import (
    inject_duplicates,
    inject_gaps,
    inject_nulls,
    inject_spikes,
)
from airside.plans.steps.extraction import (
    attach_by_position,
    block_header_to_column,
    html_record_extract,
    html_repeated_extract,
    html_table_match,
    html_table_select,
    literal_table,
    month_name_to_date,
)
from airside.plans.steps.repairs import (
    fill_constant,
    fill_gaps_monthly_mean,
    impute_column_mean,
    impute_row_mean,
    mask_above,
    sigma_filter,
)
from airside.plans.steps.rollups import (
    group_stats,
    group_sum,
    melt,
    monthly_mean,
    monthly_sum,
    pivot_years,
    yearly_sum,
)
from airside.plans.steps.selection import (
    conform_by_position,
    distinct_rows,
    drop_columns,
    drop_null_rows,
    drop_sparse_groups,
    filter_compare,
    filter_membership,
    filter_not_equal,
    rename_columns,
    select_columns,
    tag_constant,
)

__all__ = [
    "align_series",
    "attach_by_position",
    "block_header_to_column",
    "cast_numeric",
    "conform_by_position",
    "derive_arithmetic",
    "distinct_rows",
    "drop_columns",
    "drop_null_rows",
    "drop_sparse_groups",
    "fill_constant",
    "fill_gaps_monthly_mean",
    "filter_compare",
    "filter_membership",
    "filter_not_equal",
    "group_stats",
    "group_sum",
    "html_record_extract",
    "html_repeated_extract",
    "html_table_match",
    "html_table_select",
    "impute_column_mean",
    "impute_row_mean",
    "inject_duplicates",
    "inject_gaps",
    "inject_nulls",
    "inject_spikes",
    "inner_join",
    "left_join",
    "literal_table",
    "lookup_override",
    "mask_above",
    "melt",
    "month_name_to_date",
    "monthly_mean",
    "monthly_sum",
    "null_non_numeric",
    "outer_join",
    "parse_date",
    "parse_date_any",
    "patch_rows",
    "period_key",
    "pivot_years",
    "recode_values",
    "rename_columns",
    "round_half_even",
    "row_mean",
    "select_columns",
    "sigma_filter",
    "split_merged_cells",
    "split_once",
    "strip_literal",
    "tag_constant",
    "union_all",
    "union_widen",
    "yearly_sum",
]
