"""verdictflow: evaluation of LLM agents as Spark DataFrame jobs.

Operators turn an evaluation store (agent configurations and knowledge,
case files, run log, raw agent calls, traces, spans and judge verdicts) into
scores, per-example results, run summaries, quality gates and monitoring
views. See the README for the module map.
"""
