"""Multi-step jobs: staging runs, the two-run load, audited publication and
the nightly replay of every delivery batch.  Each step writes its tables
through a :class:`~orderflow.sources.store.TableStore` and continues from a
fresh read, which cuts lineage between runs."""
