"""tidewater: keyed rolling aggregates, time windows, watchlist joins, recoverable
stream state and graph distances as plain Spark DataFrame jobs.

Layout:
    sources/    reading tables, text lines and delimited files; sinks
    functions/  column expressions shared by the jobs (time parsing, tokens, markers)
    operators/  reusable DataFrame -> DataFrame operators (joins, running aggregates,
                windows, sessions, routing, graph search, iteration)
    plans/      the analyses (card fraud, clickstream, cabs, sales, sensors, staff,
                text, friendships), each a function of (spark, tables_dir)
    streaming/  restartable Structured Streaming forms of those analyses
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
