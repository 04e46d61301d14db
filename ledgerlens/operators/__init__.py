"""``DataFrame -> DataFrame`` operators composed by the jobs in ``ledgerlens.plans``."""
