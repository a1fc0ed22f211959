"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator with a general interface; :mod:`cadenza.llm.jobs` applies them to
whole tables stored as ``<data_dir>/<table>.parquet``.  Nothing else in the library imports this
package.
"""
