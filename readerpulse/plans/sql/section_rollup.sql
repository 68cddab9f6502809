WITH engagement AS ({engagement_rollup}),
sections AS ({section_windows})
{section_rollup_columns}
