"""leadlens: sales-funnel and ad-attribution reports for clinics on Spark.

Reports are DataFrame transformations over raw CRM and ad-platform tables
(leads, appointments, orders, ad spend).  ``leadlens.reports`` runs each one
over a folder of tables; ``leadlens.plans`` holds the transformations.
"""

__version__ = "0.1.0"
