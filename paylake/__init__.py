"""paylake: payroll and overtime analytics as Spark DataFrame jobs.

Layers:
  sources/    readers and writers for the payroll tables (raw extract, cleaned records, loaded dimensions)
  functions/  column expressions: text, money, hours and date cleaning, display labels
  operators/  reusable DataFrame operators: dense surrogate ids, identities, top-k, histograms, sketches
  plans/      the jobs and questions: cleaning, star and nested modelling, checks, profiles, charts, dashboard
  streaming/  incremental cleaning of landing batches with Structured Streaming
  tasks       one function per published query, taking (spark, base_dir)
"""

__all__ = ["session"]
