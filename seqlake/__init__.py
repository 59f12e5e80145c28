"""seqlake: bulk RNA-seq analysis as Spark DataFrame jobs.

Read cleaning and quality profiles, interval joins and stranded feature
counting, normalisation and donor correction, negative-binomial differential
expression, clustering, gene-set scoring and binding-site enrichment, each
expressed as DataFrame operators that run across all samples and contrasts
in one job.
"""

__version__ = "0.1.0"
