"""Readers and writers: declared schemas, table bundles, CSV and result files."""

from tessera.sources.tables import SCHEMAS, read_table, table_bundle
from tessera.sources.files import csv_scan, tsv_scan, csv_sink, save_results, load_results

__all__ = ["SCHEMAS", "read_table", "table_bundle", "csv_scan", "tsv_scan", "csv_sink", "save_results", "load_results"]
