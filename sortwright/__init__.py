"""Schema-aware partitioning, sorting and grouping of records on Spark.

Choose partition, sort and group keys independently, or let an Avro record
schema supply them; run the secondary sort in one shuffle; number or reduce each
group's rows in order; and write sorted Avro files. Keys may be nested records,
arrays, enums, unions or nullable fields, each ascending or descending.

The most used pieces are importable from here::

    from sortwright import KeySpec, desc, load_schema, secondary_sort
"""

from sortwright.keys import KeySpec, KeySpecError, asc, desc, resolve
from sortwright.operators.grouping import number_copies, reduce_sorted_groups, secondary_sort
from sortwright.operators.sorting import total_sort, with_global_position
from sortwright.schema import load as load_schema
from sortwright.schema import parse as parse_schema

__all__ = [
    "KeySpec",
    "KeySpecError",
    "asc",
    "desc",
    "load_schema",
    "number_copies",
    "parse_schema",
    "reduce_sorted_groups",
    "resolve",
    "secondary_sort",
    "total_sort",
    "with_global_position",
]
