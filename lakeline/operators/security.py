"""Per-tenant row policies applied to base tables before any aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UnknownTenantError(KeyError):
    """No row policy is registered for the tenant."""


class RowPolicyStore:
    """Tenant id to row predicate (SQL text or Column); the last one added wins."""

    def __init__(self, policies: dict[str, str | Column] | None = None):
        self._policies: dict[str, str | Column] = {}
        for tenant, rule in (policies or {}).items():
            self.add_policy(tenant, rule)

    def add_policy(self, tenant_id: str, filter_rule: str | Column) -> None:
        self._policies[tenant_id] = filter_rule

    def get_policy(self, tenant_id: str) -> str | Column | None:
        return self._policies.get(tenant_id)

    def tenants(self) -> list[str]:
        return list(self._policies)

    def predicate(self, tenant_id: str, on_missing: str = "raise") -> Column:
        """The tenant's predicate. An unknown tenant raises, or with
        ``on_missing='allow'`` sees every row."""
        rule = self._policies.get(tenant_id)
        if rule is None:
            if on_missing == "allow":
                return F.lit(True)
            raise UnknownTenantError(tenant_id)
        return F.expr(rule) if isinstance(rule, str) else rule

    def apply(self, tenant_id: str, df: DataFrame, on_missing: str = "raise") -> DataFrame:
        """Rows of ``df`` the tenant may see; a NULL predicate hides the row."""
        return df.where(F.coalesce(self.predicate(tenant_id, on_missing), F.lit(False)))


def default_policies() -> RowPolicyStore:
    """Policies over the fact joined to the source dimension."""
    return RowPolicyStore({
        "ops_api": "source_type = 'api'",
        "ops_stream": "source_type = 'stream'",
        "all_hands": "true",
    })


def secured_fact(fact: DataFrame, sources: DataFrame, tenant_id: str,
                 policies: RowPolicyStore | None = None) -> DataFrame:
    """Fact rows the tenant's policy allows, with the fact's own columns.

    Policies are predicates over the fact and its source columns; a fact
    that already carries ``source_type`` is filtered without a join.
    """
    store = policies or default_policies()
    predicate = store.predicate(tenant_id)
    columns = [c for c in fact.columns if c != "source_type"]
    if "source_type" in fact.columns:
        typed = fact
    else:
        typed = fact.join(sources.select("source_id", "source_type"), "source_id", "left")
    return typed.where(F.coalesce(predicate, F.lit(False))).select(*columns)
