"""Split a stored table into its arrival batches for backfills and replays."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starloom.functions.dates import timestamp_ntz_literal
from starloom.schemas import RECEIVED_AT


def split_by_arrival_time(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into batches covering equal, consecutive intervals of arrival time."""
    min_ts, max_ts = df.agg(F.min(RECEIVED_AT), F.max(RECEIVED_AT)).first()
    if min_ts is None:
        return [df] * num_batches
    cutoffs = [
        min_ts + (max_ts - min_ts) * index / num_batches
        for index in range(1, num_batches)
    ]
    predicates = [
        lit(False),
        *(col(RECEIVED_AT) < timestamp_ntz_literal(ts) for ts in cutoffs),
        lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(predicates)
    ]


def split_by_file(records: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split CSV records into batches by file name hash, keeping each file in a single batch."""
    bucket = pmod(xxhash64("file_name"), lit(num_batches))
    return [records.filter(bucket == index) for index in range(num_batches)]
