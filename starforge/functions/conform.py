"""Safe casts that turn unusable values into nulls instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int_id(c: Column | str) -> Column:
    """A text id as int: '' and non-numeric text give null."""
    return F.nullif(_col(c), F.lit("")).try_cast("int")


def text_to_type(c: Column | str, data_type: T.DataType) -> Column:
    """Cast text to ``data_type``; '' and unparsable text give null."""
    c = _col(c)
    if isinstance(data_type, T.StringType):
        return c
    return F.nullif(c, F.lit("")).try_cast(data_type)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Coerce columns to a target's declared types, binding by name.

    Text columns feeding numeric fields treat '' as null; any value that does not
    fit the declared type becomes null rather than stopping the load.
    """
    cols = []
    for field in schema.fields:
        src = df.schema[field.name].dataType
        c = F.col(field.name)
        if src == field.dataType:
            cols.append(c.alias(field.name))
        elif isinstance(src, T.StringType):
            cols.append(text_to_type(c, field.dataType).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
