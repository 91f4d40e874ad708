"""Dataset plans: master data, daily facts, change audit and history.

Each plan is a function of a ``Sources`` (and run dates) returning a
DataFrame; loading it into a table is a separate step (``depotflow.loads``).
"""
