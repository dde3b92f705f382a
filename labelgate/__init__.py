"""Label-gated retrieval and question answering on Spark.

The library turns a chunk table with one access label per row into a vector
index, answers whole tables or streams of chat requests under each request's
label filter, and audits and evaluates what was served.  Every step is a
DataFrame transformation; Python runs only inside Arrow-batched tasks where a
small numeric kernel is needed (vector histograms and blocked dot products).

Subpackages:

* ``sources``   - readers and writers with explicit schemas (tables, CSV, index).
* ``functions`` - column expressions and numeric kernels used by operators.
* ``operators`` - DataFrame-to-DataFrame steps (corpus, index, requests,
  retrieval, prompts, generation, evaluation, cells).
* ``plans``     - end-to-end jobs that read a folder of tables and return a
  result DataFrame.
* ``streaming`` - Structured Streaming jobs (request/reply landing, answering,
  index sync, request rates).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
