"""Reusable DataFrame operators: filters, tenant joins, hierarchies,
pivots, deduplication, data-quality rules and lineage cuts."""
