"""txwatch: anti-money-laundering transaction monitoring on Spark.

Readers live in ``txwatch.sources``, column expressions and distributed
building blocks in ``txwatch.functions``, DataFrame operators in
``txwatch.operators``, models in ``txwatch.ml``, jobs over a data folder in
``txwatch.plans`` and the streaming store in ``txwatch.streaming``; every
threshold is a field of ``txwatch.policy.Policy``.
"""
