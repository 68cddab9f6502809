WITH engagement AS ({engagement_rollup_legacy}),
sections AS ({section_windows_legacy})
{section_rollup_columns}
