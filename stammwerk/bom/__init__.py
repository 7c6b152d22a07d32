"""Bills of materials (BOMs) as a directed graph per tenant, with edges from assemblies to their components."""
