"""Measure how closely a synthetic network packet trace matches a real one, on Spark.

Both traces are profiled per port, address, address pair and flow (volume, fan-out
and packet timing); 135 metrics compare the profiles with relative error, top-N
agreement, Jensen-Shannon distance and earth mover's distance; the scores roll up into
per-phase reports.  Everything runs as DataFrame plans on the cluster.
"""
