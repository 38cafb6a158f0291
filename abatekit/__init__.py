"""abatekit: Spark jobs that trace chemicals through pollution abatement units.

The package turns yearly facility reports into a long table of treatment,
energy-recovery and recycling units, fills unreported attributes from the
closest comparable industries, and derives waste flows, chemical prices,
method succession and abatement cost per kilogram.  Every job is a lazy
DataFrame transformation that Catalyst plans as a whole.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
