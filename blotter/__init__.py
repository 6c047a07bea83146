"""Spark analytics for dated, geolocated incident reports.

The package turns raw incident extracts into a typed, duplicate-free table
and answers questions about it: busiest months, parts of the day, victim
descent in rich and poor ZIP codes, distances to police stations, data
quality checks, estimates and streaming updates. Every job is a lazy Spark
DataFrame plan; nothing is computed on the Spark driver.

Layout:
    schemas     declared column names and types
    session     the shared work folder for written tables
    sources     readers and writers for extracts, lookups and text files
    functions   column expressions (dates, clock parts, codes, geodesic km)
    operators   DataFrame -> DataFrame building blocks
    plans       the reports, built from operators
    streaming   the streaming versions of curation and reports
    jobs        one runnable function per report, taking (spark, folder)
"""

__version__ = "0.1.0"
