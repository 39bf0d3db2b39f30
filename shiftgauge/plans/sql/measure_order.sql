SELECT unnest(['ability', 'observed', 'applicability', 'task_share', 'rating']) AS measure,
       unnest(range(5)) AS place
