"""Queries that have a reference SQL statement, gathered from the library modules."""
from sitepulse.plans import circuit, config, devices, ingest, maintenance, panel, pool, power, propane, solar, water
