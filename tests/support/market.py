"""Test support for querying a market data directory through the jobs and through DuckDB."""

import inspect

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from barloom.plans import sql
from tests.support.frames import to_pandas

KEY_COLUMNS = ["asset_id", "ts"]
