"""digisales: Spark jobs for digital insurance sales, valuation and upsell.

The package turns the policy, customer, agent and margin tables of a life
insurer into a dashboard-ready sales mart and a submission/upsell report, plus
the audits, aggregates and feeds built around them.  Everything is expressed as
DataFrame transformations so Spark's optimizer plans the joins and shuffles.
"""

__all__ = ["rules", "schemas"]
