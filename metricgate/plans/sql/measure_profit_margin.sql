SELECT Month, Region, Department, ProfitMargin FROM fact
