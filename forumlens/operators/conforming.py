"""Conform an incoming batch to the target table's schema, evolving the schema where needed.

For each column whose source and target types differ, the first matching rule applies:

1. Cast the batch column, if the cast is lossless. Numbers cast to any numeric type that represents them exactly.
   Timestamps and epoch seconds convert both ways in UTC. Strings cast to the type they parse as, and integers cast
   to strings. Null is compatible with every type, as is NaN, which becomes null if the target type has no NaN.
2. Widen the target column, if some type can represent every value of both: a wider integer or decimal, or a double.
   The Parquet reader applies these promotions on read, so existing files do not need to be rewritten.
3. Reject the batch.

Struct fields, array elements and map values are conformed recursively, so one field can be cast while a sibling is
widened. New struct fields are added to the schema, and fields missing from the batch are filled with null.
Map keys keep their type, since casting them could produce duplicate keys.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    isnan,
    lit,
    map_values,
    struct,
    substring,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from forumlens.errors import ColumnTypeError
from forumlens.functions.spelling import spelled_integer, spelled_number, spelled_truth
from forumlens.functions.times import (
    parse_timestamp,
    to_epoch_seconds,
    to_utc_ntz,
    utc_date,
)
from forumlens.schemas import quoted

# Lossless widening promotions for each type.
_PROMOTIONS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}
_FLOATING = FloatType | DoubleType
_TIME = TimestampType | TimestampNTZType | DateType
_LARGEST_BIGINT = 2**63 - 1
# Path segment for array elements and map values.
_ITEMS = "[]"

_Path = tuple[str, ...]


class _TypeMismatch(NamedTuple):
    """A field whose compatibility cannot be determined from types alone. ``path`` starts with the column name.

    ``wider`` is the type the field can be widened to, if any.
    """

    path: _Path
    wider: DataType | None


def conform(
    batch: DataFrame, schema: StructType, fixed: Collection[str] = ()
) -> tuple[DataFrame, StructType]:
    """Return the batch with the table's column names and types, along with the evolved table ``schema``.

    Names match case-insensitively. New columns are appended; ``NullType`` ones are skipped until a batch has a type.
    Columns in ``fixed`` are never widened. Raises ``ColumnTypeError`` with the column, both types and a bad value.
    Values are scanned, in a single pass, only where compatibility cannot be determined from types alone.
    """
    mismatches = _find_column_mismatches(batch, schema, fixed)
    widened = {}
    checks = [
        F.min(_find_incompatible_column_value(batch, schema, mismatch.path))
        for mismatch in mismatches
    ]
    for mismatch, bad_value in zip(
        mismatches, batch.agg(*checks).first() if checks else ()
    ):
        if bad_value is not None and mismatch.wider is None:
            raise _build_type_error(batch, schema, mismatch.path, bad_value)
        if bad_value is not None:
            widened[mismatch.path] = mismatch.wider
    schema = _merge_types(batch.schema, schema, widened).toNullable()
    fields = _child_fields(schema)

    def conform_column(field: StructField) -> Column | str:
        target = fields[field.name.lower()]
        if target.simpleString() == field.simpleString():
            return quoted(field.name)
        return _cast_value(
            col(quoted(field.name)), field.dataType, target.dataType
        ).alias(target.name)

    return (
        batch.select(
            *(
                conform_column(field)
                for field in batch.schema
                if field.name.lower() in fields
            )
        ),
        schema,
    )


def rejection_reason(
    batch: DataFrame, schema: StructType, fixed: Collection[str] = ()
) -> Column:
    """Return a per-row message naming the first column that ``conform`` would reject, or null for valid rows."""
    reasons = []
    for mismatch in _find_column_mismatches(batch, schema, fixed):
        if mismatch.wider is None:
            target = _child_fields(schema)[mismatch.path[0]]
            bad_value = _find_incompatible_column_value(batch, schema, mismatch.path)
            reasons.append(
                when(
                    bad_value.isNotNull(),
                    f"{target.name} does not fit {target.dataType.simpleString()}",
                )
            )
    return coalesce(*reasons, lit(None).cast("string"))


def _child_fields(dtype: DataType) -> dict[str, StructField]:
    """Return a nested type's children (struct fields, array elements or map values), keyed by lowercase name."""
    if isinstance(dtype, StructType):
        return {field.name.lower(): field for field in dtype}
    return {
        _ITEMS: StructField(
            _ITEMS,
            dtype.elementType if isinstance(dtype, ArrayType) else dtype.valueType,
        )
    }


def _is_same_container_type(source: DataType, target: DataType) -> bool:
    if isinstance(source, MapType) and isinstance(target, MapType):
        return source.keyType.simpleString() == target.keyType.simpleString()
    return isinstance(source, StructType | ArrayType) and type(source) is type(target)


def _can_upcast(wide: DataType, narrow: DataType) -> bool:
    """Return whether ``wide`` can represent every value of ``narrow``."""
    if isinstance(wide, ArrayType) and isinstance(narrow, ArrayType):
        return _can_upcast(wide.elementType, narrow.elementType)
    if isinstance(wide, DecimalType) and isinstance(narrow, DecimalType):
        return 0 <= wide.scale - narrow.scale <= wide.precision - narrow.precision
    name = narrow.simpleString()
    return name == "void" or wide.simpleString() in (name, *_PROMOTIONS.get(name, ()))


def _find_column_mismatches(
    batch: DataFrame, schema: StructType, fixed: Collection[str]
) -> list[_TypeMismatch]:
    fixed_cols = {name.lower() for name in fixed}
    return [
        m._replace(wider=None) if m.path[0] in fixed_cols else m
        for m in _find_type_mismatches(batch.schema, schema)
    ]


def _find_type_mismatches(
    source: DataType, target: DataType, path: _Path = ()
) -> Iterator[_TypeMismatch]:
    if _is_same_container_type(source, target):
        target_fields = _child_fields(target)
        for name, source_field in _child_fields(source).items():
            if name in target_fields:
                yield from _find_type_mismatches(
                    source_field.dataType, target_fields[name].dataType, (*path, name)
                )
    elif not _can_upcast(target, source):
        supertypes = (
            wider
            for wider in (source, DoubleType())
            if _can_upcast(wider, target) and _can_upcast(wider, source)
        )
        yield _TypeMismatch(path, next(supertypes, None))


def _find_incompatible_column_value(
    batch: DataFrame, schema: StructType, path: _Path
) -> Column:
    source = _child_fields(batch.schema)[path[0]]
    target = _child_fields(schema)[path[0]]
    return _find_incompatible_value(
        col(quoted(source.name)), source.dataType, target.dataType, path[1:]
    )


def _find_incompatible_value(
    value: Column, source: DataType, target: DataType, path: _Path
) -> Column:
    """Return a value at ``path`` that cannot be cast losslessly, as a truncated string, or null if there is none."""
    if not path:
        has_value = (
            value.isNotNull() & ~isnan(value)
            if isinstance(source, _FLOATING)
            else value.isNotNull()
        )
        return when(
            has_value & _cast_value(value, source, target).isNull(),
            substring(value.cast("string"), 1, 40),
        )
    source_field = _child_fields(source)[path[0]]
    target_field = _child_fields(target)[path[0]]

    def check_child(item: Column) -> Column:
        return _find_incompatible_value(
            item, source_field.dataType, target_field.dataType, path[1:]
        )

    if isinstance(source, StructType):
        return check_child(value[source_field.name])
    return array_min(
        transform(
            value if isinstance(source, ArrayType) else map_values(value), check_child
        )
    )


def _build_type_error(
    batch: DataFrame, schema: StructType, path: _Path, bad_value: str
) -> ColumnTypeError:
    source = _child_fields(batch.schema)[path[0]]
    target = _child_fields(schema)[path[0]]
    location = f" at {'.'.join(path)}" if path[1:] else ""
    return ColumnTypeError(
        f"Column {target.name!r} is {target.dataType.simpleString()} in the table but {source.dataType.simpleString()} "
        f"in the batch, whose value {bad_value!r}{location} does not fit. The batch was not stored."
    )


def _merge_types(
    source: DataType, target: DataType, widened: dict[_Path, DataType], path: _Path = ()
) -> DataType:
    """Return the target type with the ``widened`` types applied and any source-only struct fields added."""
    if not _is_same_container_type(source, target):
        return widened.get(path, target)
    fields = _child_fields(target)
    for name, field in _child_fields(source).items():
        if existing := fields.get(name):
            fields[name] = StructField(
                existing.name,
                _merge_types(field.dataType, existing.dataType, widened, (*path, name)),
            )
        elif field.dataType != NullType():
            fields[name] = StructField(field.name, field.dataType)
    if isinstance(target, StructType):
        return StructType(list(fields.values()))
    item_type = fields[_ITEMS].dataType
    return (
        ArrayType(item_type)
        if isinstance(target, ArrayType)
        else MapType(target.keyType, item_type)
    )


def _cast_value(value: Column, source: DataType, target: DataType) -> Column:
    """Cast the value to ``target``, returning null if the cast would be lossy or is unsupported."""
    if (
        _can_upcast(target, source)
        or isinstance(source, IntegralType)
        and isinstance(target, StringType)
    ):
        return value.cast(target)
    if _is_same_container_type(source, target):
        return _cast_nested(value, source, target)
    if isinstance(target, _TIME) and isinstance(
        source, _TIME | NumericType | StringType
    ):
        return _cast_time(parse_timestamp(value, source), target)
    if isinstance(target, NumericType) and isinstance(source, _TIME):
        return _cast_value(
            to_epoch_seconds(parse_timestamp(value, source)), DoubleType(), target
        )
    if isinstance(target, NumericType) and isinstance(source, NumericType):
        return _cast_number(value, source, target)
    if isinstance(target, IntegralType) and isinstance(source, StringType):
        return _cast_value(spelled_integer(value), LongType(), target)
    if isinstance(target, _FLOATING) and isinstance(source, StringType):
        int_value = spelled_integer(value)
        float_value = _cast_value(spelled_number(value), DoubleType(), target)
        return when(int_value.isNull(), float_value).otherwise(
            _cast_value(int_value, LongType(), target)
        )
    if isinstance(target, BooleanType) and isinstance(source, StringType):
        return spelled_truth(value)
    return lit(None).cast(target)


def _cast_nested(value: Column, source: DataType, target: DataType) -> Column:
    source_fields = _child_fields(source)
    target_fields = _child_fields(target)

    def cast_child(item: Column, name: str) -> Column:
        return _cast_value(
            item, source_fields[name].dataType, target_fields[name].dataType
        )

    if isinstance(target, ArrayType):
        return transform(value, lambda item: cast_child(item, _ITEMS))
    if isinstance(target, MapType):
        return transform_values(value, lambda _, item: cast_child(item, _ITEMS))
    fields = {field.name: lit(None).cast(field.dataType) for field in target}
    fields |= {
        target_fields[name].name: cast_child(value[source_fields[name].name], name)
        for name in source_fields
        if name in target_fields
    }
    return when(
        value.isNotNull(),
        struct(*(field.alias(name) for name, field in fields.items())),
    )


def _cast_number(value: Column, source: DataType, target: DataType) -> Column:
    converted = value.try_cast(target)
    is_lossless = converted.try_cast(source) == value
    if LongType() in (source, target) and any(
        isinstance(dtype, _FLOATING) for dtype in (source, target)
    ):
        # Casts saturate, so the max bigint and the floating-point value just above it would appear to round-trip.
        is_lossless &= (value if source == LongType() else converted) != _LARGEST_BIGINT
    return when(is_lossless, converted)


def _cast_time(timestamp: Column, target: DataType) -> Column:
    if isinstance(target, DateType):
        return when(
            utc_date(timestamp).cast("timestamp_ntz") == to_utc_ntz(timestamp),
            utc_date(timestamp),
        )
    return to_utc_ntz(timestamp) if isinstance(target, TimestampNTZType) else timestamp
