"""DataFrame operators: fund discovery, history building, flows, upserts and audits."""
