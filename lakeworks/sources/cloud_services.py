"""Response schemas for the resource listing APIs of cloud services."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.json_documents import json_list


class Attribute(NamedTuple):
    """An attribute's name in reports and its dotted path in an entry. An empty path selects the entry itself."""

    name: str
    path: str = ""

    def of(self, entry: Column) -> Column:
        """Extract the attribute's value from ``entry``."""
        return reduce(
            lambda value, field: value[field], filter(None, self.path.split(".")), entry
        )


@dataclass(frozen=True)
class Service:
    """A service's resource list field and entry schema. ``inner_list`` is set for nested lists."""

    list_field: str
    entry_schema: str
    resource_id: Attribute
    kind: Attribute | None = None
    state: Attribute | None = None
    inner_list: str | None = None
    is_global: bool = False

    def _columns(self) -> dict[str, Attribute | None]:
        return {"resource_id": self.resource_id, "kind": self.kind, "state": self.state}

    def entries(self, payload: Column) -> Column:
        """Parse the payload into an array of ``struct<resource_id, kind, state>``, or null if the list is missing."""
        parse_list = partial(json_list, payload, self.list_field, share_worker=True)
        if self.inner_list:
            groups = parse_list(f"struct<{self.inner_list}:array<{self.entry_schema}>>")
            resources = F.flatten(F.array_compact(groups[self.inner_list]))
        else:
            resources = parse_list(self.entry_schema)

        def normalize_entry(entry: Column) -> Column:
            null_string = F.lit(None).cast("string")
            values = {
                name: attr.of(entry) if attr else null_string
                for name, attr in self._columns().items()
            }
            return F.struct(*(value.alias(name) for name, value in values.items()))

        return F.transform(resources, normalize_entry)

    def attributes(self) -> Column:
        """Map this service's attribute names to the ``resource_id``, ``kind`` and ``state`` columns."""
        columns_by_attribute = {
            attr.name: column for column, attr in self._columns().items() if attr
        }
        return F.map_from_arrays(
            F.lit(list(columns_by_attribute)), F.array(*columns_by_attribute.values())
        )


Services = Mapping[str, Service]

# Each service's response list and fields, mapped to the attribute names used in reports.
SERVICES: Services = {
    "EC2": Service(
        "Reservations",
        "struct<InstanceId:string, InstanceType:string, State:struct<Name:string>>",
        Attribute("instance_id", "InstanceId"),
        kind=Attribute("type", "InstanceType"),
        state=Attribute("state", "State.Name"),
        inner_list="Instances",
    ),
    "RDS": Service(
        "DBInstances",
        "struct<DBInstanceIdentifier:string, Engine:string, DBInstanceStatus:string>",
        Attribute("db_instance_id", "DBInstanceIdentifier"),
        kind=Attribute("engine", "Engine"),
        state=Attribute("status", "DBInstanceStatus"),
    ),
    "S3": Service(
        "Buckets",
        "struct<Name:string>",
        Attribute("bucket_name", "Name"),
        is_global=True,
    ),
    "Lambda": Service(
        "Functions",
        "struct<FunctionName:string, Runtime:string>",
        Attribute("function_name", "FunctionName"),
        kind=Attribute("runtime", "Runtime"),
    ),
    "ECS": Service("clusterArns", "string", Attribute("cluster_arn")),
    "EKS": Service("clusters", "string", Attribute("cluster_name")),
    "DynamoDB": Service("TableNames", "string", Attribute("table_name")),
    "CloudWatch": Service(
        "MetricAlarms",
        "struct<AlarmName:string, StateValue:string>",
        Attribute("alarm_name", "AlarmName"),
        state=Attribute("state", "StateValue"),
    ),
}
