"""tabulon: supervised learning on large tables, written as Spark jobs.

The package turns two modelling workloads into reusable DataFrame operators:

* a binary classification workload over detector events (ingest, profile, split,
  tune and refit random forests, boosted trees and feed-forward networks, compare
  them, explain them, score new events continuously);
* a claim-amount workload over insured vehicle-years (profile, prune and clean
  columns, rebalance classes, encode categories, fit a ridge baseline and a
  two-part model made of a claim classifier gating a Gamma severity model, score
  next year's vehicles).

Layout:

* ``sources``   reading, validating, staging and storing tables and models;
* ``functions`` column expressions shared by the operators;
* ``operators`` DataFrame -> DataFrame building blocks (cleaning, profiling,
  sampling, encoding, models, tuning, metrics);
* ``plans``     the named end-to-end jobs over the event and claims tables;
* ``streaming`` Structured Streaming versions of the profiles and scorers.
"""

__version__ = "0.1.0"
