"""Spark-native auditing and scoring of a bank sales campaign.

Start from :class:`campaignlens.sources.tables.CampaignTables` (the raw tables of one
folder) and :class:`campaignlens.config.CampaignConfig` (dates, thresholds, weights);
reports live in :mod:`campaignlens.plans`, jobs that write them in
:mod:`campaignlens.jobs`, streams in :mod:`campaignlens.streaming`, and every report
with default parameters as a function of ``(spark, root)`` in :mod:`campaignlens.reports`.
"""

__version__ = "0.1.0"
