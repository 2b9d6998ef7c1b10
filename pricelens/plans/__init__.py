"""Jobs that compose operators over a folder of Parquet tables.

Each job takes a session and the folder holding the input tables
(``price_snapshots``, ``feed_files``, ``fx_payloads``, ``usd_rates``) and
returns a DataFrame.  Jobs that store tables write below the session's
shared storage folder (see ``pricelens.session.storage_root``).
"""
